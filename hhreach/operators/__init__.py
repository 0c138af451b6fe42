"""Composable DataFrame operators of the audience reports."""
