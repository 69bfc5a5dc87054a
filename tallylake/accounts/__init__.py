"""Account-level views of the warehouse: statements and daily balances."""
