"""Readers and writers for raw feeds, warehouse tables, CSV reports and saved forecasts."""
