"""Sources and sinks: table reads, the event topic, the KPI write log."""
