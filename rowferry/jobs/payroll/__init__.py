"""Jobs for contracts, payslips and payroll configuration."""
