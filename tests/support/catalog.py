"""Discovers the library's built-in queries and their corresponding SQL definitions."""

import importlib
import inspect
import pkgutil

import demandcast.queries

_MODULES = [
    importlib.import_module(f"demandcast.queries.{module.name}")
    for module in pkgutil.iter_modules(demandcast.queries.__path__)
    if module.name not in ("common", "shared_sql")
]

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SQL_DEFINITIONS = {
    name: sql
    for name, function in QUERIES.items()
    if (sql := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
