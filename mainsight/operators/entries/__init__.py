"""Approval workflow and dashboards for manually entered figures."""
