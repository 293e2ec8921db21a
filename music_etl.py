"""Starts the commands of ``starmart.cli`` from the folder that holds the package."""

from starmart.cli import command

if __name__ == "__main__":
    command()
