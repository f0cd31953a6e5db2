"""End-to-end jobs built from the operators: reports, stored reports, loads, moderation."""
