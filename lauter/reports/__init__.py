"""Read-only reports on feeds, files and listings. Each takes and returns DataFrames."""
