"""Batch jobs that compose sources and operators. Each is safe to rerun after an interruption."""
