"""The warehouse and the jobs that build it: raw, staging, dimensions, fact and marts."""
