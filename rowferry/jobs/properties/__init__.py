"""Jobs for company-dependent values."""
