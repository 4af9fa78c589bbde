"""DataFrame -> DataFrame transforms: typing, the fact joins, counts, rankings and reports."""
