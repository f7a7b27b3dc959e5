"""Data lake jobs: extract, load, archive, report, summarise, compact and purge."""
