"""The batch jobs that build the extract, landing, bronze, silver and gold layers."""
