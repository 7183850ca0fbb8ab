"""End-to-end jobs: each takes a Spark session and a data folder and returns a DataFrame.

* ``inputs``     raw scans, discovery, timestamp and file checks, quarantine
* ``alignment``  sensor alignment on the 10 ms grid and reports on it
* ``labels``     label segments, extents and the named exercise timeline
* ``ingest``     raw folder to the partitioned warehouse, reruns and validation
* ``warehouse``  views, rules, reports, lookups and repairs over stored tables
* ``recognition`` exercise recognition from motion windows, scored on held-out subjects
"""
