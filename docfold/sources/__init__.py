"""Readers for the catalogue tables and the side tables of the index sync."""

from docfold.sources.catalog import Catalog, JdbcCatalog, SchemaMismatch, TABLE_SCHEMAS, read_table
from docfold.sources.jdbc import read_jdbc_table

__all__ = ["Catalog", "JdbcCatalog", "SchemaMismatch", "TABLE_SCHEMAS", "read_table", "read_jdbc_table"]
