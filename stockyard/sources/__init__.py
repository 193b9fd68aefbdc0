"""Data sources and sinks: input tables, landing files, the table store and exports."""
