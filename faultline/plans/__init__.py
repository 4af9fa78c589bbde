"""Jobs that read and write the lake: ingests, the fact publish, the full refresh and SQL analysis."""
