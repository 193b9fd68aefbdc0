"""Time series, alert rules, notifications and platform health reports."""
