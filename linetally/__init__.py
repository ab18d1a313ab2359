"""linetally: batch and streaming analytics over line-oriented text inputs on Spark.

Three job families share one set of DataFrame operators:

* titles  - tokenise free-text title lines, count words, rank and summarise them;
* links   - parse an adjacency-list link graph, find orphan and most-linked pages,
            rank a chosen league of pages, and score every page by PageRank;
* visits  - clean a comma-separated visit log, draw exact repeatable samples and
            report visitor/host pairs and per-visitor first/last visits.

Every operator takes and returns a ``pyspark.sql.DataFrame`` built from native
Spark expressions, so Catalyst prunes columns, pushes filters into the scan and
plans partial aggregation before every shuffle.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
