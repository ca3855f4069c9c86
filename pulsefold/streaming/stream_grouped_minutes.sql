FROM {{downsample_grouped}}
