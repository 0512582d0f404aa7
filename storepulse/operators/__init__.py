"""DataFrame-to-DataFrame operators: relational building blocks, lifecycle
event branches, message flattening and routing, reports and paging."""
