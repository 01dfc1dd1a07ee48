"""End-to-end reports and batch jobs built from the operators."""
