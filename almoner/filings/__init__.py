"""Tax return ingestion: identify monitored organisations, locate their filings and parse them."""
