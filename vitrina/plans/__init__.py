"""Jobs: each function takes a session and the folder of input tables
(``<name>.parquet`` files), runs one report or processing step end to end, and
returns its result as a DataFrame.  Jobs that must leave outputs behind
(snapshots, reports, stores, models) write them under the shared folder named
by ``spark.checkpoint.dir``."""
