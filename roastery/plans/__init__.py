"""Stage jobs: ingest, extract, stage, model, report, repair, audit and merge."""
