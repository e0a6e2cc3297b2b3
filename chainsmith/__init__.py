"""chainsmith: index EVM chain data with Spark.

The package turns saved JSON-RPC replies (``eth_getBlockByNumber`` with full
transactions and ``eth_getBlockReceipts``) into typed block, transaction and
receipt tables, lands them as JSON, loads them into sorted warehouse tables by
full refresh, high-water or key upsert, and runs data checks and chain
analytics over the result.  Every step is a DataFrame job; nothing is passed
whole through the Spark driver.
"""

__all__ = ["schemas", "session"]
