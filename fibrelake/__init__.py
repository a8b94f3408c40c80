"""fibrelake: a Spark-native lake for fixed-broadband subscription data.

Published archives of ``;``-separated CSV files are selected and landed,
read into a bronze table, typed into silver, and modelled as a star schema
(four dimensions and an aggregated fact) that callers query with Spark SQL.
Around that core sit audits of the raw landings, market analytics over the
current landing of each file, and streaming jobs that keep results up to
date as landings arrive.

Sub-packages:

* ``functions`` - column expressions (lenient number parsing, keys, regions,
  header names).
* ``sources`` - table and file I/O, the lake layout, archive access.
* ``operators`` - general DataFrame transforms (bounded broadcast, star
  joins, slowly changing dimensions, graph components, trends, clusters).
* ``plans`` - the broadband pipeline and the jobs built on it.
* ``streaming`` - Structured Streaming jobs over arriving landings.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
