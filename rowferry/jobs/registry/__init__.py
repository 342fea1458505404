"""Jobs for migrating modules and the external id registry."""
