"""The jobs: letter datasets, reports, validation, letters, refreshes."""
