"""Jobs and ready-made queries: the index store, first load, resume, polling refresh."""
