"""The jobs: features, training, models, backtests, dashboards and reports."""
