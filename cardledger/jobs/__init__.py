"""End-to-end jobs: loading landed files, the daily native run and the model-path build."""
