"""Jobs over a data folder: each reads the landed tables under ``root`` and
returns its result as a DataFrame (writing tables where the job owns one)."""
