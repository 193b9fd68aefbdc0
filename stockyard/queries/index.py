"""Registry of all predefined queries, keyed by name."""

import inspect

from stockyard.queries import alerts, catalogue, metrics, streams, warehouse

QUERIES = {
    name: query
    for module in (warehouse, catalogue, metrics, alerts, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
