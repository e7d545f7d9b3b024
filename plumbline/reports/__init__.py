"""Published warehouse outputs: dashboard extracts, the weekly report, the data dictionary and role-based views."""
