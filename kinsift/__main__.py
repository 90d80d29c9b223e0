from kinsift.cli import main

main()
