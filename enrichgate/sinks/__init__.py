"""Writers for JSON lines and workbooks."""
