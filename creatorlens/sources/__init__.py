"""Declared schemas, table readers, report writers and the keyed merge table."""
