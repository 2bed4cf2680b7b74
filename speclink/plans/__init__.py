"""The laboratory's business logic, with one package per domain.

Each package contains DataFrame transformations, a ``queries`` module that applies them to a directory
of source tables, and ``.sql`` files with equivalent reference queries for the tests.
"""
