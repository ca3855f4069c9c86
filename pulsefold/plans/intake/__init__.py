"""Recording ingestion: upload discovery, decoding and validation."""
