"""tripflow: origin-destination trip analytics on Spark.

Monthly trip files are landed, keyed, dated, checked and enriched with a
zone dimension; destinations are ranked per origin and month by passengers
(zones) or rides (boroughs); rank changes are kept as a history; rankings
answer lookups by origin and month.  Everything is expressed with the
DataFrame / Spark SQL / Structured Streaming APIs over Parquet tables.

Layout:

* ``functions``  - column expressions (trip id hash, null tokens, months, CSV fields)
* ``sources``    - readers for the input tables, bucket listings, raw CSV lines,
                   and the table store the jobs write to
* ``operators``  - DataFrame-to-DataFrame steps: staging, rankings, history,
                   lookups, profiles and reports
* ``plans``      - end-to-end jobs that read tables from a folder and return a
                   DataFrame, plus the incremental runs that write a store
* ``streaming``  - file-stream landing/staging/ranking and a lookup stream
"""

__version__ = "0.1.0"
