"""Ownership analytics: individual partners, branch networks, company groups and ownership chains."""
