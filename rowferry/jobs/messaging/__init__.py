"""Jobs for the message log: conversations, revisions and social posts."""
