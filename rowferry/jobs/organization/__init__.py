"""Jobs for companies, partners and their templates."""
