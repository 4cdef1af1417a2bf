"""Column expressions shared by the operators, and the per-series forecasting helper."""
