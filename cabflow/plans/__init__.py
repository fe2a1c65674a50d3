"""Multi-step jobs: landing, monthly publishing, backfills and warehouse loads."""
