"""Writers: message outboxes, append-only ledgers and derived tables.

Writers only add files. None of them deletes or overwrites an existing path.
"""
