"""File manifests for the download area and planning for syncing it to the raw store."""
