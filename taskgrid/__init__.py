"""taskgrid: office task-tracker analytics on Spark.

Worklists, queues, dashboard counters, reports, bulk edits and click-log
replay over task tables of any size, as DataFrame operators (see
``taskgrid.jobs`` for one runnable job per query).
"""
