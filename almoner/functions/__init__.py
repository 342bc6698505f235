"""Column functions built from native Catalyst expressions, without Python UDFs."""
