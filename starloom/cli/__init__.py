"""Command-line interface: one subcommand per job, plus one for all audits, reports and models."""
