"""DataFrame-to-DataFrame operators: catalog, spans, metrics, history,
quality checks and exports."""
