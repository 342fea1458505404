"""Signing certificates and their private keys."""
