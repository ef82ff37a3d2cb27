"""costclock: workforce time accounting on Spark.

Employees upload a month at a time: a timesheet, a calendar export and,
optionally, punch-clock sessions. costclock validates every upload, stages
the accepted ones, replays preview decisions into a store of work days and
work events, and splits each day's booked time across configurable cost
units.

Layout:

* ``sources``    -- reading the raw upload tables and writing exports.
* ``functions``  -- Column expressions (parsing, durations, week numbers,
                    hour formatting).
* ``operators``  -- DataFrame -> DataFrame steps: checks, ingestion,
                    mapping, decision replay, allocation, reports.
* ``plans``      -- jobs that compose operators and write tables.
* ``streaming``  -- Structured Streaming versions of the import and
                    commit jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
