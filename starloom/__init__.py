"""starloom: a Spark-native dimensional warehouse.

Raw extracts of a consulting firm (PM bookings, issue-tracker worklogs and issues, staff and
work calendars, holidays, absences, planning-cube cells, ledger evaluation files, invoices) are
turned into a star schema with reusable DataFrame operators, and reporting views are composed
on top of it: booking reconciliation, staff capacity, plan allocation, budgets and the ledger.

Layout:

* ``functions`` - Column expressions (keys, hashes, dates, text, numbers).
* ``operators`` - DataFrame operators (dedup, lookups, intervals, merges, hierarchy, quality).
* ``sources``   - reading source tables, snapshots, documents and workbooks; writing tables.
* ``plans``     - the dimension, fact, capacity, planning, ledger and cube jobs.
* ``streaming`` - the streaming booking upsert.
* ``jobs``      - one ``(spark, source_dir)`` entry point per job.
"""

__version__ = "0.1.0"
