"""Jobs that publish recordings as minute tables, JSON documents and run reports."""
