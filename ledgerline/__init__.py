"""ledgerline: Spark jobs that load retail-bank customer and transaction data into an analytics store.

Batch side: fold contact records into one contact card per customer, replicate warehouse tables without their
repeated rows, merge monthly snapshots, and check the loaded data.  Stream side: deduplicate the transaction
topic, archive new payloads, route group-tagged messages, keep running write statistics, and turn JSON events
into typed rows of per-type detail tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own expressions, so the same code
runs on a laptop session and on a cluster.
"""

__version__ = "0.1.0"
