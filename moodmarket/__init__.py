"""A Spark data warehouse and analytics for measuring how forum sentiment aligns with asset price moves."""
