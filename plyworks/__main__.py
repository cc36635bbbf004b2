from plyworks.cli import main

main()
