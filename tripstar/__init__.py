"""tripstar: load raw taxi-trip deliveries into an audited star schema with Spark.

The library reads trip files and partner CSV exports, checks every row against a declared
contract, sets rejects aside with their reasons, builds and joins dimensions, types and
numbers fact rows, appends them batch by batch with a ledger of every load, and reports on
the stored facts.  Every job is a plain DataFrame plan; nothing collects rows to the driver.
"""

__version__ = "0.1.0"
