"""DataFrame-to-DataFrame operators: feed state, facts, versions, serving, quality, reconciliation.

Each ``<name>.sql`` file beside them restates a query in plain SQL for tests.
"""
