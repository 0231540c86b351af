"""DataFrame -> DataFrame operators over raw history, panels and metrics."""
