"""motionlake: wearable motion-sensor pipelines on Spark.

Raw accelerometer, gyroscope and exercise-label recordings are turned into
aligned 100 Hz six-channel series, run-length label segments and two
partitioned warehouse tables, which are then checked by data-quality rules.
Every step is a DataFrame transformation keyed by subject, so a whole cohort
runs as one distributed plan.

Sub-packages:

* ``functions``  column expressions (timestamp parsing, path parsing, peaks)
* ``sources``    raw-table and warehouse readers and writers
* ``operators``  DataFrame-to-DataFrame building blocks (alignment, segments,
                 as-of tagging, quality rules)
* ``plans``      end-to-end jobs that read a data folder and return a result
* ``streaming``  Structured Streaming versions of ingest and checks
* ``ml``         exercise recognition on aligned motion windows
"""

from motionlake.session import get_session, shared_dir

__all__ = ["get_session", "shared_dir"]
