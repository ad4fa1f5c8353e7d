"""Named jobs: each takes (spark, source_dir) and returns a DataFrame.

source_dir holds the raw tables as `<name>.parquet`. Jobs that write tables
put them in the store of that source folder (see sources.store) and return
what they wrote, read back from the store.
"""
