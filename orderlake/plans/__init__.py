"""Plans: the tables, reports and checks, each a DataFrame built from the inputs."""
