"""Jobs of (spark, source_dir): read the input tables of a source folder, write what
the job owns under the mart root of that source, and return the result DataFrame."""
