"""Data sources and sinks: delimited files, warehouse tables, databases and topics."""
