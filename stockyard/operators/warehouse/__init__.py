"""Dimensions, facts, marts and the analyses built on sales and purchases."""
