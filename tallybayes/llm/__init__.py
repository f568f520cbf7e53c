"""Operators that prepare training text for language models: one module per operator, jobs in ``queries``."""
